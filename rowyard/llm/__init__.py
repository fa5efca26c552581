"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns and returns the same rows with
result columns added. Other columns pass through, unless a result column has the same name and
replaces them. Null text is treated as empty, text is never truncated, and empty input produces
empty output.
"""
