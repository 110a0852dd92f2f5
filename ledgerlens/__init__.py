"""Rank bank accounts by suspicious transfer activity using Apache Spark."""
