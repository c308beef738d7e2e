"""Reports on playlists, tracks, albums and artists."""
