"""Generic DataFrame operators with no banking logic. None requires an entire group to fit in a single task."""
