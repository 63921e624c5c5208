"""Readers for the landed tables and topics, and decoders for their payloads."""
