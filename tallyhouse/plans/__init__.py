"""Multi-step jobs that keep a warehouse up to date: refreshes, deliveries, views and exports."""
