"""The dashboard and other reports on revenue, demand and routes."""
