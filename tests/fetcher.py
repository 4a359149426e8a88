"""A fake fetcher that writes API responses to the landing zone. All responses are synthetic."""

import json
from itertools import count
from pathlib import Path

from dealwright.sources.landing import LandingZone, Poll

TRUNCATED_BODY = '{"_embedded": {"leads": [{"id": 1, "upda'


def page(entity: str, *records) -> str:
    key = "custom_fields" if entity.endswith("_custom_fields") else entity
    return json.dumps({"_embedded": {key: records}})


class FakeFetcher:
    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.landing = LandingZone(spark, str(folder))
        self._poll_numbers = count(1)
        self._response_ids = count(1)

    def land(self, **records: list) -> Poll:
        """Write the next poll with one valid page per entity."""
        return self.land_attempts(
            **{name: [[page(name, *rows)]] for name, rows in records.items()}
        )

    def land_attempts(self, **attempts: list[list[str]]) -> Poll:
        """Write the next poll, given each entity's attempts as lists of response bodies."""
        poll_no = next(self._poll_numbers)
        for entity, entity_attempts in attempts.items():
            for attempt, bodies in enumerate(entity_attempts, 1):
                folder = (
                    self.folder / f"poll_no={poll_no}/entity={entity}/attempt={attempt}"
                )
                folder.mkdir(parents=True)
                responses = [
                    {"response_id": next(self._response_ids), "body": body}
                    for body in bodies
                ]
                (folder / "responses.json").write_text(
                    "\n".join(map(json.dumps, responses))
                )
        return self.landing.poll(poll_no)
