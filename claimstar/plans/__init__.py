"""Jobs over the claims model: building the star schema, auditing it, and
answering the billing questions and dashboard tables."""
