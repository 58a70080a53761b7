"""Agent and customer plans: identity resolution, geolocation, retention and messaging."""
