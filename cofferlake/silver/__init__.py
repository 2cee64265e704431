"""Conformed tables derived solely from bronze: deduplicated, versioned and converted to euro."""
