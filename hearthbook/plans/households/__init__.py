"""Reports, checks and publishing per household."""
