"""Models that infer undeclared information: risk scores, PII flags and duplicate agents."""
