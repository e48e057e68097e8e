-- Every agreement with itself and each agreement that it reaches, walked one link at a time.
WITH RECURSIVE walk AS (
    SELECT agreement_number, agreement_number AS ancestor, parent_agreement AS next_ancestor,
        [agreement_number] AS visited
    FROM agreements
    UNION ALL
    SELECT w.agreement_number, a.agreement_number, a.parent_agreement,
        list_append(w.visited, a.agreement_number)
    FROM walk w JOIN agreements a ON a.agreement_number = w.next_ancestor
    WHERE NOT list_contains(w.visited, a.agreement_number)
)
SELECT agreement_number, ancestor, next_ancestor, (len(visited) - 1)::INTEGER AS depth FROM walk
