"""Artist recommendations based on play counts, an artist catalogue and aliases for misspelt artists."""
