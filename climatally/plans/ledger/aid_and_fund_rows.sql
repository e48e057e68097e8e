-- uses: weighted_rows
SELECT * FROM weighted_rows
WHERE (type_of_flow = 'ODA' OR (type_of_flow = 'OOF' AND extending_agency = 'Fund'))
    AND type_of_agreement <> 'Rammeavtale' AND year >= 2014
