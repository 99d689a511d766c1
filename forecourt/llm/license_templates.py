"""Phrases and standard notice templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One sentence of a license notice.

    Notices of related licenses differ by only a word or two, so set similarity alone cannot
    distinguish them. A matching block is assigned the ``label`` only if it contains all required
    words (``marks``) and none of the excluded words (``rivals``).
    """

    label: str
    text: str
    marks: str = ""
    rivals: str = ""


# License names matched as consecutive words anywhere in a text, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation"
)
_COMMONS_NOTICE = (
    "This work is licensed under a Creative Commons {} 4.0 International License"
)

# Standard notice text, as published by each license's steward.
TEMPLATES = (
    Template("agpl", _GNU_NOTICE.format("Affero General"), "affero"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied",
    ),
    Template(
        "boost", "Distributed under the Boost Software License, Version 1.0", "boost"
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "redistribution",
    ),
    Template(
        "cc-by",
        _COMMONS_NOTICE.format("Attribution"),
        "commons attribution",
        "noncommercial noderivatives sharealike",
    ),
    Template(
        "cc-by-nc", _COMMONS_NOTICE.format("Attribution-NonCommercial"), "noncommercial"
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc nc"),
    Template(
        "cc-by-nd", _COMMONS_NOTICE.format("Attribution-NoDerivatives"), "noderivatives"
    ),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc nd"),
    Template(
        "cc-by-sa", _COMMONS_NOTICE.format("Attribution-ShareAlike"), "sharealike"
    ),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc sa"),
    Template(
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work",
        "waived",
    ),
    Template(
        "epl",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
        "eclipse",
    ),
    Template("gpl", _GNU_NOTICE.format("General"), "gnu", "affero lesser"),
    Template(
        "gpl",
        "This work is licensed under the GNU General Public License",
        "gnu",
        "affero lesser",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "fee",
    ),
    Template("lgpl", _GNU_NOTICE.format("Lesser General"), "lesser"),
    Template("mit", "Released under the MIT License", "mit license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "restriction",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)
