"""Personal data in texts: fixed patterns, and weaker candidates judged by aggregated votes.

What the patterns find and the validity checks confirm is always reported.
Looser candidates get votes from labelers: a check of the value, lists of known
prefixes and endings, and the words before. They are phone numbers without a
country code, addresses written with "at" and "dot", and single numbers out of
a run of several, which the patterns take for one and the checks then refuse. Expectation maximisation
estimates from all candidates how reliable each labeler is; its probabilities
train a classifier, which decides on the looser candidates.

Everything runs as built-in column functions. Only counts by combination of
votes come to the driver, one row per kind of candidate and combination of votes.
"""

from __future__ import annotations

from math import exp, prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "listed", "context")
ACCEPTED = 0.9  # least probability of a looser candidate that is reported
_CONTEXT = 24   # characters before a candidate that are searched for words
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"

# Possessive quantifiers (++) find the same matches without backtracking, so long runs neither overflow nor take
# quadratic time. An address can start only where its run of characters does, or behind the previous match.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}\x20?[\[(]dot[\])]\x20?[A-Za-z]{2,24}",
    "ip": r"(?<![0-9])(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}(?![0-9])",
    # in groups only with a card network's first digits, so that a group before the card isn't taken for its start
    "card": r"(?<![0-9])(?:[0-9]{14,19}|(?:2[2-7]|4[0-9]|5[0-9]|6[0-9])[0-9]{2}(?:[\x20-][0-9]{4}){3}|3[04-9][0-9]{2}[\x20-][0-9]{6}[\x20-][0-9]{4,5})(?![0-9])",
    "phone": r"\+1(?:[\x20().-]*[0-9]){10}(?![0-9])|\+[2-9](?:[\x20().-]*[0-9]){9,14}(?![0-9]|\.[0-9])"
             r"|(?<![0-9+().-])(?<![0-9+]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
# What a text must hold for a pattern to match or its match to be valid. These tests are quick, and few texts pass them.
_FOURTEEN_DIGITS = r"[0-9](?:[\x20-]?[0-9]){13}"
_NEEDED = {
    "found_email": "@",
    "found_ip": r"[0-9]\.[0-9]",
    "found_card": _FOURTEEN_DIGITS,
    "found_phone": r"\+[0-9]",
    "loose_email": r"[\[(][Aa][Tt][\])]",
    "loose_ip": r"[0-9]\.[0-9]",
    "loose_card": _FOURTEEN_DIGITS,
    "loose_phone": r"\+[1-9]|[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
}
# How a well-formed value looks, a labeler for all candidates.
_FORM = {
    "email": r"^[A-Za-z][A-Za-z0-9._%+-]*[A-Za-z0-9]\x20?[\[(@]",
    "ip": r"^[1-9]",
    "card": r"^[0-9]",
    "phone": r"^(\+|(\([2-9][0-9]{2}\)|[2-9][0-9]{2})[\x20.-][2-9])",
}
# Endings of common mail domains; addresses of single machines; first digits of card networks; dialling codes and first digits of area codes.
_LISTED = {
    "email": r"(?i)(com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
    "ip": r"^([1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": r"^(2[2-7]|3[04-9]|[456])",
    "phone": r"^\(?(\+|[2-9])",
}
_WORDS = {
    "email": r"(?i)(e-?mail|contact|write|kontakt|correo|courriel)",
    "ip": r"(?i)(\bip\b|address|host|server|adresse)",
    "card": r"(?i)(card|credit|visa|karte|carte|tarjeta)",
    "phone": r"(?i)(phone|call|tel|fax|mobile|telefon|llama)",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _small_part(part: Column) -> Column:
    number = F.regexp_replace(part, "^0+(?=.)", "")
    return (F.length(number) <= 3) & (F.substring(number, 1, 3).cast("int") <= 255)


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), _small_part)
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans(gaps: Column, values: Column) -> Column:
    """Positions in code points of a pattern's matches, from the matches and the text between them."""
    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(_CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(F.arrays_zip(gaps.alias("gap"), values.alias("value")), start, step, lambda so_far: so_far["spans"])
    return F.filter(spans, lambda s: s["value"].isNotNull())  # the text behind the last match comes without one


def _votes(kind: str, value: Column, before: Column) -> Column:
    """One digit per labeler: 1 for a vote, 0 for none."""
    each = [value.rlike(_FORM[kind]), value.rlike(_LISTED[kind]), before.rlike(_WORDS[kind])]
    return F.concat(*[vote.cast("int").cast("string") for vote in each])


def _candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """Add found_<kind>, the confirmed spans, and loose_<kind>, the looser ones with their votes."""
    searched = {f"found_{k}": p for k, p in _PATTERNS.items()} | {f"loose_{k}": p for k, p in _LOOSE.items()}
    text = F.coalesce(F.col(text_col), F.lit(""))
    tests = {needed: f"has_{i}" for i, needed in enumerate(dict.fromkeys(_NEEDED.values()))}
    has = {name: F.col(tests[needed]) for name, needed in _NEEDED.items()}
    # in steps, so that no test or search of a text runs twice
    docs = docs.withColumns({name: text.rlike(needed) for needed, name in tests.items()})
    docs = docs.withColumns({f"gaps_{n}": F.when(has[n], F.split(text, p, -1)) for n, p in searched.items()}
                            | {f"values_{n}": F.when(has[n], F.regexp_extract_all(text, F.lit(p), F.lit(0)))
                               for n, p in searched.items()})
    docs = docs.withColumns({n: F.coalesce(_spans(F.col(f"gaps_{n}"), F.col(f"values_{n}")), F.array().cast(_SPANS))
                             for n in searched}).drop(*tests.values(), *[f"{part}_{n}" for n in searched for part in ("gaps", "values")])
    docs = docs.withColumns({f"found_{k}": _confirmed(k) for k in KINDS}
                            | {"loose_card": F.filter("loose_card", lambda s: _is_valid("card", s["value"]))})
    return docs.withColumns({f"loose_{k}": _voted(k) for k in _LOOSE})


def _confirmed(kind: str) -> Column:
    return F.filter(F.col(f"found_{kind}"), lambda s: _is_valid(kind, s["value"]))


def _voted(kind: str) -> Column:
    """The looser candidates that no confirmed span of the kind overlaps, with their votes."""
    others = F.filter(F.col(f"loose_{kind}"), lambda s: ~F.exists(
        F.col(f"found_{kind}"), lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    return F.transform(others, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _votes(kind, s["value"], s["before"]).alias("votes")))


def _ballots(kind: str, confirmed: bool) -> Column:
    """What the labelers say of a kind's confirmed or looser candidates."""
    def ballot(s: Column) -> Column:
        votes = _votes(kind, s["value"], s["before"]) if confirmed else s["votes"]
        return F.struct(F.lit(kind).alias("kind"), votes.alias("votes"), F.lit(confirmed).alias("confirmed"))

    return F.transform(F.col(f"{'found' if confirmed else 'loose'}_{kind}"), ballot)


def _reported(kind: str, confirmed: bool, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), F.lit(kind).alias("kind"),
        s["end"].alias("end"), F.lit(confirmed).alias("confirmed")))


def _convincing(kind: str, accepted: list[str]) -> Column:
    """The looser candidates whose votes are accepted."""
    return F.filter(F.col(f"loose_{kind}"), lambda s: F.concat(F.lit(f"{kind} "), s["votes"]).isin(accepted))


def estimate_reliability(counts: dict[tuple[str, str, bool], int], rounds: int = 50) -> dict[tuple[str, str, bool], float]:
    """The probability that a candidate of (kind, votes, confirmed) is real, by expectation maximisation.

    Labelers are taken to err independently. Confirmed candidates are real;
    they fix which of the two groups is which.
    """
    real = {c: 1.0 if c[2] else 0.3 + 0.4 * c[1].count("1") / len(LABELERS) for c in counts}
    for _ in range(rounds):
        share, says = {}, {}
        for kind in {c[0] for c in counts}:
            loose = [c for c in counts if c[0] == kind and not c[2]]
            share[kind] = (1 + sum(counts[c] * real[c] for c in loose)) / (2 + sum(counts[c] for c in loose))
        for truth in (True, False):
            weight = {c: counts[c] * (real[c] if truth else 1 - real[c]) for c in counts}
            says[truth] = [(1 + sum(w for c, w in weight.items() if c[1][i] == "1")) / (2 + sum(weight.values()))
                           for i in range(len(LABELERS))]
        for c in (c for c in counts if not c[2]):
            fits = {t: prod(p if v == "1" else 1 - p for p, v in zip(says[t], c[1], strict=True)) for t in says}
            yes, no = share[c[0]] * fits[True], (1 - share[c[0]]) * fits[False]
            real[c] = yes / (yes + no)
    return real


def _accepted(candidates: DataFrame) -> list[str]:
    """Combinations (kind and votes) of looser candidates that the trained classifier takes for personal data."""
    rows = [_ballots(kind, confirmed) for kind in _LOOSE for confirmed in (True, False)]
    counted = candidates.select(F.explode(F.concat(*rows)).alias("c")).groupBy("c.kind", "c.votes", "c.confirmed").count()
    counts = {(r.kind, r.votes, r.confirmed): r["count"] for r in counted.collect()}
    if all(confirmed for _, _, confirmed in counts):
        return []
    real = estimate_reliability(counts)
    columns = [f"is_{k}" for k in _LOOSE] + list(LABELERS)
    inputs = {c: [float(c[0] == k) for k in _LOOSE] + [float(v) for v in c[1]] for c in counts}
    rows = [(label, n * (real[c] if label else 1 - real[c]), *inputs[c]) for c, n in counts.items() for label in (0.0, 1.0)]
    table = candidates.sparkSession.createDataFrame([r for r in rows if r[1] > 0], ["label", "weight", *columns])
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(table))
    margins = {c: model.intercept + sum(w * v for w, v in zip(model.coefficients, x, strict=True)) for c, x in inputs.items()}
    return [f"{kind} {votes}" for (kind, votes, confirmed), margin in margins.items()
            if not confirmed and 1 / (1 + exp(-margin)) >= ACCEPTED]


def find_personal_data(docs: DataFrame, text_col: str = "text", as_col: str = "personal_data") -> DataFrame:
    """Add an array of spans (start, kind_order, kind, end, confirmed), by start and kind; rows and columns stay.

    Positions count code points, end exclusive. Spans of one kind don't
    overlap, except that a looser one may touch another kind's. Null and empty
    texts have none. A column named as_col is replaced.
    """
    found = _candidates(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                    F.col(text_col).alias("text")), "text")
    accepted = _accepted(_candidates(docs.select(F.col(text_col).alias("text")), "text"))
    spans = [_reported(k, True, F.col(f"found_{k}")) for k in KINDS]
    if accepted:
        spans += [_reported(k, False, _convincing(k, accepted)) for k in _LOOSE]
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != as_col],
                        F.array_sort(F.concat(*spans)).alias(as_col))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one's kind."""
    def step(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["upto"] + 1, span["start"] - so_far["upto"])
        mark = F.concat(before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.concat(so_far["text"], F.when(span["start"] >= so_far["upto"], mark).otherwise("")).alias("text"),
                        F.greatest(so_far["upto"], span["end"]).alias("upto"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["upto"] + 1, F.length(text)))))
