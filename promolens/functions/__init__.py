"""Domain-independent utilities: SQL expressions, quantiles and skew handling."""
