"""Writers for published reports and for state tables persisted between job runs."""
