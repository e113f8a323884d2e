"""Readers for the landing zone and decoders for raw landed files."""
