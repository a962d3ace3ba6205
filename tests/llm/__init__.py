"""Tests for the corpus operators. All texts, chats, addresses and credentials in them are synthetic."""
