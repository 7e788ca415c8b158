"""Notice templates for detecting common licences. Words in double braces are mandatory."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template and its licence label. A `base` notice contains only the name of a licence family."""

    label: str
    text: str
    base: bool = False


_GPL_GRANT = "under the terms of the {{GNU General Public License}} as published by the Free Software Foundation, either "

NOTICES = (
    Notice("mit", "{{MIT License}}", base=True),
    Notice("apache", "{{Apache License}}", base=True),
    Notice("gpl", "{{General Public License}}", base=True),
    Notice("mit", "Released under the {{MIT License}}"),
    Notice("mit", "Licensed under the {{MIT License}}"),
    Notice("mit", "{{SPDX-License-Identifier: MIT}}"),
    Notice(
        "mit",
        "Permission is {{hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Notice("apache-2.0", "Licensed under the {{Apache License, Version 2.0}}"),
    Notice("apache-2.0", "{{SPDX-License-Identifier: Apache-2.0}}"),
    Notice("gpl-2.0", "the {{GNU General Public License, version 2}}"),
    Notice("gpl-2.0", _GPL_GRANT + "{{version 2}} of the License"),
    Notice("gpl-3.0", "the {{GNU General Public License, version 3}}"),
    Notice("gpl-3.0", _GPL_GRANT + "{{version 3}} of the License"),
    Notice("lgpl", "the GNU {{Lesser General Public License}}"),
    Notice("agpl", "the GNU {{Affero General Public License}}"),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}",
    ),
    Notice(
        "bsd",
        "{{Redistribution and use}} in source and binary forms, with or without modification, {{are permitted}} "
        "provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {{with or without fee is "
        "hereby granted}}",
    ),
    Notice(
        "unlicense",
        "This is free and {{unencumbered software}} released into the {{public domain}}",
    ),
    Notice("cc0-1.0", "{{CC0 1.0}} Universal"),
    Notice("cc-by-4.0", "Licensed under {{CC BY 4.0}}"),
    Notice("cc-by-4.0", "Creative Commons {{Attribution 4.0}} International License"),
    Notice("cc-by-sa-4.0", "Licensed under {{CC BY-SA 4.0}}"),
    Notice(
        "cc-by-sa-4.0",
        "Creative Commons {{Attribution-ShareAlike 4.0}} International License",
    ),
    Notice("cc-by-nc-4.0", "Licensed under {{CC BY-NC 4.0}}"),
    Notice(
        "cc-by-nc-4.0",
        "Creative Commons {{Attribution-NonCommercial 4.0}} International License",
    ),
    Notice("all-rights-reserved", "{{All rights reserved}}"),
)
