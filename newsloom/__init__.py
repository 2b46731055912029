"""Newsloom: content-based, collaborative and hybrid news recommendation on Spark."""
