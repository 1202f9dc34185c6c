"""Named queries and the scheduled jobs that write their outputs."""
