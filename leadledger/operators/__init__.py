"""DataFrame -> DataFrame operators of the ad-spend and CRM pipeline."""
