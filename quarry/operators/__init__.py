"""DataFrame -> DataFrame operators. They take frames and column names, know
nothing about where the data lives, and build one lazy plan for Catalyst."""
