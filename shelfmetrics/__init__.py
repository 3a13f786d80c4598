"""Exports, reports and live tables for public-library consortia, built on Apache Spark."""
