"""Composite jobs and the entry points that run each query over a tables folder."""
