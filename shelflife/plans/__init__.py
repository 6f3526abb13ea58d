"""Job entry points and multi-step plans (loading, reports, exports, refresh)."""
