"""Corpus preparation for training text models: language, rules, search, archives,
packing, mixing, token counts, secrets and duplicates. ``jobs`` runs each over a folder of tables."""
