"""Incremental processing of the till log: a de-duplicated line store fed by a
Structured Streaming query, counts over it, and a receipt-keyed basket table merged
batch by batch."""
