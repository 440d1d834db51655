-- The ledger's dated purchases and sales with positive amounts and a known issuer and owner.
-- uses: trade_ledger
SELECT *
FROM trade_ledger
WHERE trans_code IN ('P', 'S') AND trans_shares > 0 AND trans_pricepershare > 0 AND trans_date IS NOT NULL
  AND issuercik <> '' AND rptownercik <> ''
