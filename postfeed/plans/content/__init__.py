"""Content analytics: word and sticker usage."""
