"""Readers, validators and writers of the transaction tables and messages."""
