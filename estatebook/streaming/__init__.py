"""Structured Streaming versions of the vendor invoice and work-order reports."""
