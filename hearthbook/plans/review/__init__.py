"""Jobs that support manual review of flagged transactions and category rule authoring."""
