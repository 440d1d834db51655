"""Analyses of the trade ledger: prices, trading activity, holdings and the ownership network."""
