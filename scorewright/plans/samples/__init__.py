"""Build labelled training samples and the candidate pool from the name lists."""
