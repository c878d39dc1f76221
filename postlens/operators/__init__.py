"""DataFrame -> DataFrame transforms, usable on batch and (where stateless) streaming inputs."""
