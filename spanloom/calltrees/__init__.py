"""Call tree analyses. These require raw spans, the only spans that include parent IDs."""
