-- uses: agreement_ancestors
SELECT agreement_number, ancestor AS root_agreement, depth,
    CASE WHEN ancestor IS NULL THEN 'cycle' WHEN next_ancestor IS NULL THEN 'complete' ELSE 'broken'
    END AS status
FROM agreements
LEFT JOIN (
    SELECT * FROM agreement_ancestors
    WHERE next_ancestor IS NULL OR next_ancestor NOT IN (SELECT agreement_number FROM agreements)
) USING (agreement_number)
