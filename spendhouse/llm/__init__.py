"""Operators that turn raw crawled text into training data: filtering, de-duplication,
mixing, tokenisation and integrity audits, each a Spark job over whole tables."""
