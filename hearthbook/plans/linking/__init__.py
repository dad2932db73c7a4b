"""Group linked transactions, accounts and merchants into connected components."""
