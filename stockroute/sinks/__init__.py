"""Output sinks. Every sink is safe to rerun after an interruption, and none of them deletes files."""
