"""Audience analytics: sessions, retention, identities, journeys and market baskets."""
