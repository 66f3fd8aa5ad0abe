"""Forest cover classification: predict a land plot's cover type from terrain and soil features."""
