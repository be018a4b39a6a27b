"""Readers and writers: tweet CSV exports, sentence envelopes, the message feed."""
