-- uses: transfers
SELECT ab.oper_date, ab.payer AS account_a, bc.payer AS account_b, ca.payer AS account_c,
       ab.postings + bc.postings + ca.postings AS postings
FROM transfers AS ab
JOIN transfers AS bc ON bc.oper_date = ab.oper_date AND bc.payer = ab.payee
JOIN transfers AS ca ON ca.oper_date = ab.oper_date AND ca.payer = bc.payee AND ca.payee = ab.payer
WHERE ab.payer < bc.payer AND ab.payer < ca.payer
