"""Reports on leads, stage transitions, activity and load health."""
