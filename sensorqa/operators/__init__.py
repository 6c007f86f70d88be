"""Distributed operators: ordered runs, reports, fault planting and charts."""
