"""Table builders and jobs: the star schema under three profiles, serving tables, incremental merges and reports."""
