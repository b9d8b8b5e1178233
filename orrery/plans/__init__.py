"""Compositions of operators: cohort definitions, the prediction study and the census map."""
