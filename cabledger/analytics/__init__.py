"""Dashboard tables and analyses of revenue, demand and routes."""
