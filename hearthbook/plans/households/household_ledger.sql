-- uses: canonical_reclassified
-- The ledger rows of registered accounts, with their household.
SELECT l.*, household_id FROM canonical_reclassified l JOIN source_accounts USING (source_name)
