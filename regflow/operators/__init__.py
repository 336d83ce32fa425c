"""The jobs: records, counts, offsets, publishing and data-quality reports."""
