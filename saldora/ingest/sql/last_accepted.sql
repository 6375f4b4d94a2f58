-- The last delivery from which each feed, loaded on its own, is accepted.
-- uses: load_verdicts
SELECT feed, max(delivery) AS delivery FROM load_verdicts WHERE verdict = 'LOADED' GROUP BY feed
