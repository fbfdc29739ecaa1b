"""Operators for building training corpora from crawled text at scale."""
