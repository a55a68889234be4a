"""Column expressions: text rules, type coercion, date arithmetic, similarity and markup."""
