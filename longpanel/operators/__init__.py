"""DataFrame-to-DataFrame operators of panel assembly."""
