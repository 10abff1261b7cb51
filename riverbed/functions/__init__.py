"""Column expressions: tokenizers, case mapping, text parsers with validity tests, UTF-8 payloads, line formats."""
