"""DataFrame operators: cleaning, the eight analyses, report additions, grouped and batched variants, quality checks and release merging."""
