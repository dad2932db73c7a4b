-- uses: judged_copies
-- The kept copies, with their loaded values and what the rules make of them.
SELECT * FROM judged_copies WHERE place = 1
