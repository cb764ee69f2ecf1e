"""Best-seller rankings: computing, publishing and analyzing the daily top ten."""
