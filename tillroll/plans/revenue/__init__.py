"""Financial reporting: provider royalties and payouts, revenue, refunds and prices."""
