"""IP geolocation stability: how long an IP address maps to the same postal code."""
