"""Jobs over a folder of named tables: each reads what it needs and composes
operators.  Jobs with side effects (onboarding, loading, auditing, publishing,
logging) live in their own modules."""
