"""End-to-end runs that chain operators and sinks in the order a run must keep."""
