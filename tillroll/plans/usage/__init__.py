"""Jobs that build and publish the monthly usage-time share reports, plus related analyses."""
