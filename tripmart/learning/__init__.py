"""Machine learning models for bookings. Each is trained only on data before its cutoff date."""
